"""pacekit: a Spark-native loader and query library for fitness-activity API data.

It turns landed API responses (JSON bodies stored as text) into validated, flat
activity and athlete tables, profiles and types their columns in one distributed
pass, replaces stored tables all-or-nothing, and answers reporting, audit and
maintenance questions over the landed and published tables.

Everything runs as DataFrame plans; Python on executors is limited to the API
transport and to one small helper that cuts JSON arrays into exact element text.
"""

__version__ = "0.1.0"
