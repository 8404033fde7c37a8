"""Column functions: dates, HTML text, INN checks, size-checked joins and scalable ordered sums."""
