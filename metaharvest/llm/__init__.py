"""Operators that prepare text, pages and vectors as training data.

One module per operator; :mod:`metaharvest.llm.queries` applies them to a
folder of tables. Nothing else in the package imports this subpackage.
"""
