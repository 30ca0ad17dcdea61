"""Structure, inference, explanation and pruning of stored decision trees.

A tree is a set of rows with the ``tree_nodes`` schema, identified by ``run_id``. Its nodes are numbered from 0
in preorder, left child first. Tree depth is limited, so a window partitioned by tree has bounded size
regardless of the number of trees or training rows.
"""
