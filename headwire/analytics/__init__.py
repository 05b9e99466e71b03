"""Reports, estimates and models over polls, the topic and the article table."""
