"""The sales warehouse: five cleaned silver models and the eight gold tables built on them."""
