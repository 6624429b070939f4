"""Plan building blocks that keep ordered, keyed work distributed."""
