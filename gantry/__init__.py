"""gantry: road-camera traffic analytics on Spark.

Licence-plate sightings ("passes") from roadside camera sites ("monitors") are
analysed with DataFrame and Structured Streaming operators: camera health,
busiest sites and roads, speeding profiles, vehicle tracks, route funnels,
plate collisions, cars travelling together, traffic-shaped sampling and live
sliding-window speeds with watch-list alerts.

Every operator is a function from DataFrames to a DataFrame built only from
Spark's built-in expressions, so Catalyst can push filters into the scan,
prune columns and plan partial aggregation.
"""

__version__ = "0.1.0"
