"""The model graph, declared data tests, the batch build, exports and incremental merges."""
