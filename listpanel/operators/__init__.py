"""DataFrame-to-DataFrame transformations.

Operators are independent of input and output paths. Some trigger Spark jobs eagerly, to find a
table's dates or hot keys, or to materialize an intermediate table in the shared scratch directory.
"""
