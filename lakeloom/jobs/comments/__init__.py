"""Jobs for course site comments, staged from the site's database as daily loads with string columns."""
