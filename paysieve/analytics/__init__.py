"""Batch DataFrame transformations for analysing payments, accounts, alerts and raw topics."""
