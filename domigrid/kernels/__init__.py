"""NumPy kernels for the few operations that cannot be written as column expressions.

Spark matches the shapes and joins them into one row. The kernels are then vectorised over the rows
of an Arrow batch. Points are complex numbers ``x + yj``, and every edge stores its row index.
"""
