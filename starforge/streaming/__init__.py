"""Structured Streaming jobs over landed extract files.

Each job reads an extract as a file stream and folds its micro-batches into a store of keyed tables,
which takes each batch whole and once: the number of the batch is committed together with the
tables. A restarted query replays the batch it was stopped in; if that batch was committed already,
nothing changes.
"""
