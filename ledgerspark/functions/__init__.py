"""Native column expressions: parsers, money arithmetic and fiscal periods."""
