"""Whole jobs: table loads, exports, reports and the harvest flows."""
