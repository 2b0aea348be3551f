"""Seller reports: fulfillment speed, on-time performance, reach and market share."""
