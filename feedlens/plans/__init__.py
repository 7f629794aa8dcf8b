"""Cleaners, reports, feed checks, the daily batch refresh and the reference SQL of the batch queries."""
