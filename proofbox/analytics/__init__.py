"""Business reports on cleaned sales data that complement the gold marts."""
