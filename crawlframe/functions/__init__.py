"""Column expressions shared by the operators.

Everything here builds a Spark ``Column`` from built-in functions, so it runs
inside whole-stage code generation with no Python on the executors, except
:mod:`crawlframe.functions.inflate`, which holds the one Arrow-batched UDF the
engine needs (Spark has no built-in gzip/zlib inflate).
"""
