"""A synthetic feed that is small enough to verify by hand.

It omits some columns, includes one that is never loaded, and duplicates title A with different values.
"""

FEED = """\
Property_Title,Address,State,Zip,Year_Built,Bed,Bath,HOA,HOA_Flag,\
Underwriting_Rehab,Rehab_Calculation,List_Price,Expected_Rent,Notes
A,"  1 Elm St, Unit ""B""  ",TX,00501,1999,3,2.5,100,Yes,12000,1234.5,240000,2000,first
A,9 Other Rd,CA,90001,2005,4,3,150,,15000,,250000,1900,repeat
B, None ,TX,73301,1800,0,0.5,0,No,-5,800,90000,900,bounds
C,3 Oak Ave, NA ,N/A,1801,two,-1,,Yes,,,"$1,200",NaN,junk
,4 Lost Ln,TX,73301,2000,2,1,50,Yes,1,1,100000,1000,no title
nan,5 Lost Ln,TX,73301,2000,2,1,50,Yes,1,1,100000,1000,token title
D,6 Pine Ct,NY,10001,2031,1,1,12.5,,0,0,50000,501,yield bound
"""
