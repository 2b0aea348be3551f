"""Jobs that incrementally update stored tables from the orders change feed.

Each job tracks which feed files it has processed. Rerunning it on the same target, after an
interruption or when new files arrive, applies the remaining files, however late their updates are.
"""
