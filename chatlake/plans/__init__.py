"""Predefined plans: functions that take ``(spark, data_dir)`` and run one job or query on a data directory.

Plans never modify the data directory. A plan that writes output uses scratch space and returns the
written data, so it doubles as a dry run of its job. Other parameters are optional keyword arguments.
"""
