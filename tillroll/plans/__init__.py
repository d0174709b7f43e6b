"""Jobs and queries over a folder holding the shop's tables, one module per stage."""
