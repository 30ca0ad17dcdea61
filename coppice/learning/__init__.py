"""Learners: functions that take training examples and a list of fits and return a table of tree nodes.

``growth`` is the level-wise learner. It packs the examples (``blocks``), computes their ``bins``, and runs two kinds
of Spark job: one pass per level for ``large_nodes``, and one shuffle to build the subtrees of ``small_nodes``. Within
a task, ``histograms`` counts rows and ``scans`` selects splits; ``split_search`` selects them in Spark SQL when a node
has too many distinct values for one task. ``spark_ml`` wraps Spark ML's decision trees in the same interface.
"""
