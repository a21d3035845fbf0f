"""Jobs for statement blocks stored as dated workbooks in working folders."""
