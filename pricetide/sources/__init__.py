"""Readers for the raw tables and the file formats they arrive in."""

from pricetide.sources.tables import (
    read_basket_categories,
    read_basket_prices,
    read_basket_products,
    read_price_quotes,
    read_table,
)

__all__ = [
    "read_basket_categories",
    "read_basket_prices",
    "read_basket_products",
    "read_price_quotes",
    "read_table",
]
