"""Jobs that read a feed as a stream.

Each job processes the available data and stops. Rerunning it with the same ``mart_dir`` picks up only
new files. With ``every``, such as ``"2 hours"``, it keeps running at that trigger interval instead,
and each micro-batch uses wall-clock time rather than ``run_time``.
Results are independent of arrival order and micro-batch boundaries.
"""
