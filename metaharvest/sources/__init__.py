"""Sources: text lines, portal lists, recorded API calls and live fetching."""
