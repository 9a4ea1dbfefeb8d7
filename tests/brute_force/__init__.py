"""Brute-force reference implementations of the jobs, sharing no code with the library."""

from tests.brute_force.addresses import AddressJobs
from tests.brute_force.texts import TextJobs


class BruteForce(AddressJobs, TextJobs):
    """Compute expected rows from a folder of input tables, with one method named after each job."""
