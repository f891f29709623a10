"""Brute-force reference implementations of the queries in plain Python.

They share no code with the library. Each takes a
:class:`tests.brute_force.world.ReferenceContext` and yields the expected rows as dicts. Columns
with arbitrary values, such as IDs, are omitted.
"""
