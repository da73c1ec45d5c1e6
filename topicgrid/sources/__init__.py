"""Readers and writers: table folders, point sets, stored grids, synthetic points."""
