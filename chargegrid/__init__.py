"""Spark jobs for planning electric-vehicle (EV) charging networks.

Each layer depends only on those listed before it: ``functions`` (column expressions), ``sources`` (feeds and the table
store), ``operators`` (DataFrame transformations), ``jobs`` and ``streaming`` (operators connected to a store) and
``plans`` (named queries over a data directory). ``session`` and ``operators.scaling`` are shared by all layers.
"""

__version__ = "0.1.0"
