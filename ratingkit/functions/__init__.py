"""Column expressions: line parsing, JSON codecs, factor dot products."""
