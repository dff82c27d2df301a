"""Column expressions: date parsing and calendar parts, strict numbers, cyclical encodings."""
