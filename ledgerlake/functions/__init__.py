"""Column-level functions: parsing of raw text and derived display and calendar columns."""
