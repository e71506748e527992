"""The dimensional model: cleaned region, state and fact tables, and the views that join them."""
