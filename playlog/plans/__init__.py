"""Built-in queries. Each takes a session and a folder of input tables and returns a DataFrame.

Inputs are never modified: queries that run a job use a copy in the shared scratch folder.
Most also have a reference SQL definition under ``sql/``; see :mod:`playlog.plans.definitions`.
"""

# Modules in this package that do not define queries.
SUPPORT_MODULES = {"common", "definitions"}
