"""Brute-force reference implementations of the queries: row by row, in pure Python, sharing no code with the library.

Each public function named after a query takes the data directory and returns or yields that query's rows.
"""
