"""DataFrame-to-DataFrame operators.

Operators with a ``state`` argument work directly on batch DataFrames. To use one on a stream,
call it for each micro-batch and pass that batch as ``state``.
"""
