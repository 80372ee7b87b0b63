"""Data mart business logic: cost and revenue rules, dimension keys, and the profit fact table built from them."""
