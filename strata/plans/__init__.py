"""Jobs: spec rows in, tables and control records out.

Each job takes a :class:`~strata.plans.workspace.Workspace` (session, table store and spec
table).  Every module also offers functions of ``(spark, data_dir)`` named after the question
they answer, which run a job over a folder of given tables and return its result as a
DataFrame.
"""
