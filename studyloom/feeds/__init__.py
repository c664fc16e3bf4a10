"""One module per source system, each parsing landed responses into valid and rejected rows."""
