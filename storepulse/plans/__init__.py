"""Reusable physical-plan shapes: scalar attachment and distributed ordered scans."""
