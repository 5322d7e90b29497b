"""Column expressions: text helpers and the feed's ordered business rules."""

from partfeed.functions import rules, text

__all__ = ["rules", "text"]
