"""Models fitted to the price history, and the half-hourly trading bot that uses them."""
