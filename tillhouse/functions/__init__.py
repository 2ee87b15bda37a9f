"""Column expressions: parsing, date parts, money and file sizes."""
