"""Jobs that stage, validate and publish the address product."""
