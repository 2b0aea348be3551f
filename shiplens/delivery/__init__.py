"""Delivery reports: lead times, delays by region and period, and the impact of delays."""
