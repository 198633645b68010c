"""Ready-made queries. Each takes a session and the folder that holds the raw feeds.

Queries that store their result do so in the shared work folder; call the job or the operators
behind them to choose the place. Beside each module, a ``*_sql`` module states the same results
in plain DuckDB SQL, written for clarity and not for speed, and the tests compare the two.
"""
