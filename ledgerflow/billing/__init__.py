"""Domains, hosting subscriptions and the invoice lines that bill them."""
