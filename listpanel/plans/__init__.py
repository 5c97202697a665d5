"""Named queries. Each takes a session and a data folder, and returns a DataFrame.

A query passes the folder's tables to operators or to a job. Jobs run against an empty store in the
shared scratch folder, so their results can be read until the application ends.
"""
