"""Load tables incrementally from Structured Streaming sources.

Late and duplicate rows can arrive after an unbounded delay, so no watermark would be safe. State is
stored in the mart's own tables instead, where it can be inspected and is limited by storage rather
than executor memory.
"""
