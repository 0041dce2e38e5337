"""Scalar SQL expression builders that use only Spark built-ins.

Each function takes a Spark SQL string, usually a column name, and returns a SQL string for use in
``selectExpr``, ``where`` or ``expr``. A string reaches the JVM in one Py4J call, whereas every
``Column`` operator costs a dozen, which added seconds to each plan built from the raw meter lines.
"""
