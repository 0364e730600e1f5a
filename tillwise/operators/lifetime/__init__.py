"""Customer lifetime value from two probabilistic models: repeat purchasing and spend per order.

Both expect one row per buyer with these columns:

- ``repeat_orders``: number of orders after the first (frequency, x in the literature)
- ``active_days``: days from the first order to the last (recency, t_x)
- ``age_days``: days from the first order to the end of the observation period (T)
- ``mean_spend``: average order value
"""
