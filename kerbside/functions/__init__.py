"""Column expressions. They run in the JVM and never start a job.

The longer formulas are written as SQL and take column names: a plan then costs one call to the JVM
for each formula instead of one for each operator in it.
"""
