"""Column expressions that format values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML special characters and their entities. The ampersand must be first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def format_money(amount: Column) -> Column:
    """Format an amount as currency, e.g. $1,234.50 or $-5.00."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_days(days: Column, unit: str = " days") -> Column:
    """Format a duration with two decimal places, e.g. 2.50 days."""
    return F.concat(F.format_string("%.2f", days), F.lit(unit))


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def html_row(*cells: Column) -> Column:
    """Build an HTML table row from cells that are already formatted and escaped."""
    return F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )
