"""Pure DataFrame -> DataFrame operators.

Nothing here reads or writes storage; the ``plans`` package wires the
operators to tables and sinks.
"""
