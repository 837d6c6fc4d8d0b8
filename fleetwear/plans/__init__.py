"""The batch jobs.

A job takes a session and the folder of input tables and returns its result. One that stores
anything also takes ``output_dir``, its workspace. Running it again on the same workspace replaces,
upserts or resumes; without one it gets a new folder inside the cluster's shared folder.
"""
