"""Jobs over the shop: typing and loading the exports, and the reports."""
