"""DataFrame -> DataFrame operators of the options and bars marts.

Every operator is a pure function of its input DataFrames, usable with
``DataFrame.transform``; only ``chainmart.sources`` and ``chainmart.plans``
read or write storage.
"""
