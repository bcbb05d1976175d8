"""Column-expression helpers shared by the operators.

All helpers return ``Column`` objects built from Spark SQL built-ins, so they
stay on the JVM side and inside whole-stage code generation.
"""
