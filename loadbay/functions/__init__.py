"""Column expressions and SQL expression strings. All use built-in Spark functions, so they run in the JVM.

None depends on the session time zone or on ANSI mode.
"""
