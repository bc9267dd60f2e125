"""End-to-end jobs: each reads the contact tables under a folder, runs the
operators and writes its outputs below the session's shared folder.

Every job takes `(spark, tables_dir)` and returns its main result as a
DataFrame; jobs that must persist results return a read of what they wrote,
so the work is done once and the returned plan is a plain scan.
"""
