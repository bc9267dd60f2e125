"""listwright: contact-list preparation and analysis as Spark jobs.

Cleaning, combining, matching, verifying, splitting, profiling and
address-validity modelling for e-mail contact lists, written with the
DataFrame API so that the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
