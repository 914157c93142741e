"""PySpark analytics for public-transit schedule feeds.

Reads a bus-network feed (operators, calendars, routes, fares, trips, service
windows, stops and stop times, plus an itinerary list), normalises it into
eight network tables, audits their keys and references, and answers network
questions — which lines serve a stop, a line's itinerary and timetable, how
fares are distributed, which lines or stops are inactive — as DataFrame jobs.
"""

from transitlake.plans.network import Network

__all__ = ["Network"]
