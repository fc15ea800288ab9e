"""Analytics on chat, gifts, cells and nicknames, implemented as DataFrame transformations.

The logs deliver some records more than once, under the same id. Unless documented otherwise,
functions deduplicate these records, drop records with a null grouping or ordering column, and
compare text exactly.
"""
