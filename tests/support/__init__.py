"""Shared test helpers: edge-case input tables, brute-force reference results and comparisons."""
