"""Jobs and reports, each exposed as a function that takes ``(spark, folder)`` and returns a DataFrame.

The folder is a *snapshot*: Parquet exports of the inputs and warehouse layers (see ``snapshot``).
Reports only read it. Jobs that modify tables run in a scratch warehouse, so their results can be
inspected without changing the snapshot.

Most queries have an accompanying ``.sql`` file with a simple reference implementation that is not
optimised for scale (see ``definitions``).
"""
