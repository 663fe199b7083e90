"""Serving layer for stored tables: read gold tables by name and look up records by key."""
