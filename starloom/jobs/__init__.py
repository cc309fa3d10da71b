"""The jobs of a mart of persons and their contacts, built from the rest of the library.

Every job takes a session and the folder of delivered tables, and returns a DataFrame. A job that
writes also takes ``mart_dir``, the mart's folder; without one it works in a new place in the
cluster's shared folder. Delivered tables are never changed.
"""
